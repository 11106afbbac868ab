SELECT from_page, to_page,
       count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(pause) FILTER (next_url IS NOT NULL) AS mean_seconds
FROM (
    SELECT *,
           coalesce(nullif(regexp_extract(url, '^/page/([a-z]+)', 1), ''), 'other') AS from_page,
           CASE WHEN next_url IS NOT NULL
                THEN coalesce(nullif(regexp_extract(next_url, '^/page/([a-z]+)', 1), ''), 'other')
           END AS to_page
    FROM {{click_successors}}
)
GROUP BY from_page, to_page
