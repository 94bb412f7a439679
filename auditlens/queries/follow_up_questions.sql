-- An auditor's follow-up questions to the standard reports, and a starting point for scripts of your own.

-- How does each day's login trouble split between inside and outside addresses?
SELECT day, count(*) AS failed_logins, count_if(is_external) AS from_outside, count(DISTINCT user_id) AS names_tried
FROM audit_facts
WHERE is_failed_login
GROUP BY day
ORDER BY day;

-- Who exported data outside business hours or at a weekend, and how much at most?
SELECT user_id, count(*) AS exports, max(rows_exported) AS largest_export
FROM audit_facts
WHERE is_export AND (is_off_hours OR is_weekend)
GROUP BY user_id
ORDER BY largest_export DESC NULLS LAST;

-- Which outside addresses both guessed passwords and got in?
WITH attempts AS (
    SELECT user_ip, count_if(is_failed_login) AS failures, count_if(is_good_login) AS successes
    FROM audit_facts
    WHERE is_external AND action = 'LOGIN'
    GROUP BY user_ip
)
SELECT * FROM attempts WHERE failures >= 5 AND successes > 0;

-- Which results are undocumented, and which systems report them?
SELECT source_system, result, count(*) AS events
FROM audit_events
WHERE result NOT IN ('SUCCESS', 'FAILURE', 'ERROR')
GROUP BY source_system, result;
