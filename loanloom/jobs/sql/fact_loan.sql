FROM rebuilt_facts_1
