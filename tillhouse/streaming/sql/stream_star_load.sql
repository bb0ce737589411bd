SELECT table_name, member_key, count(*) AS line_count
FROM {{member_mentions}}
GROUP BY ALL
