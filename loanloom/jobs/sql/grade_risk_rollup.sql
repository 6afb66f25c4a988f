SELECT ['sub_grade', 'grade', 'all'][1 + grouping(grade) + grouping(sub_grade)] AS level, grade, sub_grade,
    count(*) AS loan_count, count(*) FILTER (is_bad) AS bad_count, bad_count / loan_count AS bad_rate,
    sum(loan_amount) AS funded_amount,
    weighted_avg(int_rate, if(loan_amount > 0, loan_amount, NULL)) AS weighted_int_rate
FROM book_3
GROUP BY ROLLUP (grade, sub_grade)
HAVING count(*) > 0
