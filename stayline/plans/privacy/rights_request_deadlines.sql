SELECT * EXCLUDE (days_off),
    if(kind = 'erasure',
       [day FOR day IN [requested_at::DATE + n::INTEGER FOR n IN range(1, 366)]
        IF isodow(day) <= 5 AND NOT list_contains(days_off, day)][5],
       requested_at::DATE + 30) AS due_on,
    greatest(coalesce(closed_at::DATE, DATE '2026-06-01') - due_on, 0)::INTEGER AS days_late,
    CASE WHEN closed_at::DATE <= due_on THEN 'met' WHEN closed_at IS NOT NULL THEN 'missed'
         WHEN due_on < DATE '2026-06-01' THEN 'overdue' ELSE 'open' END AS standing
FROM rights_requests, (SELECT coalesce(list(holiday_on), []) AS days_off FROM public_holidays)
