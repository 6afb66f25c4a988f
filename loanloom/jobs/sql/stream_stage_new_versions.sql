FROM staged_1 UNION FROM staged_2 UNION FROM staged_3
