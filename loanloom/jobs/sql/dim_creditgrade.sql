FROM stored_grades_3
