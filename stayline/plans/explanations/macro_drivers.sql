-- uses: labelled_drivers, watchlist_summary
SELECT client_id, feature,
    (row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, feature))::INTEGER AS macro_rank,
    count(*) AS members, avg(impact) AS avg_impact, mode(label) AS label,
    round_even(count(*) / scored_members * 100 * 10, 0) / 10 AS prevalence_pct
FROM labelled_drivers JOIN watchlist_summary USING (client_id)
WHERE impact > 0
GROUP BY client_id, feature, scored_members
QUALIFY macro_rank <= 5
