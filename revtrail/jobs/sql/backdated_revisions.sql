SELECT rev, user_id, revtstmp,
       max(revtstmp) OVER (ORDER BY rev ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
       date_sub('second', revtstmp, latest_before) AS seconds_behind
FROM revisions
QUALIFY revtstmp < latest_before
