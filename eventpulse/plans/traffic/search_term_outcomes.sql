SELECT trim(regexp_replace(
           regexp_extract(split_part(url, '#', 1), '^[^?]*[?](?:.*?&)??q=([^&]*)', 1, 's'),
           '([ +]|%20)+', ' ', 'g'), ' ') AS term,
       count(*) AS searches,
       count(*) FILTER (next_page = 'product') AS opened_product,
       count(*) FILTER (next_page = 'search') AS searched_again,
       count(*) FILTER (next_url IS NULL) AS left_shop,
       opened_product / searches AS success_share
FROM (
    SELECT *, regexp_extract(next_url, '^/page/([a-z]+)', 1) AS next_page
    FROM {{click_successors}}
)
WHERE starts_with(url, '/page/search') AND term <> ''
GROUP BY term
