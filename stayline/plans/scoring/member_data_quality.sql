-- uses: checked_members
SELECT client_id,
    count(*) AS n_rows,
    count(*) - count(member_id) AS null_member_ids,
    count(member_id) - count(DISTINCT member_id) AS repeated_member_rows,
    count(*) - count(age) AS null_ages,
    count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (complete AND NOT labelled) AS unlabelled_rows,
    count(*) FILTER (labelled AND churned = 1) AS churners,
    count(*) FILTER (labelled AND churned = 0) AS stayers,
    churners >= 10 AND stayers >= 10 AS trainable
FROM checked_members
GROUP BY client_id
