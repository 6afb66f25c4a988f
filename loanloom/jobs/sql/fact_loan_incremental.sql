FROM stored_facts_3
