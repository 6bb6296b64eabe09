SELECT wm_yr_wk, min(date::DATE) AS week_start,
       lag(min(date::DATE)) OVER (ORDER BY min(date::DATE)) AS previous_week_start
FROM calendar
GROUP BY wm_yr_wk
