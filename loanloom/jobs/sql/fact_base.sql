FROM rebuilt_base_1
