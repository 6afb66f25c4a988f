FROM stored_facts_2
