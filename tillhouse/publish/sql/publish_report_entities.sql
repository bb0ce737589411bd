SELECT
    report || ':' || row_id AS node_id,
    report AS label,
    group_kind || ':' || group_value AS group_node,
    count(group_value) OVER (PARTITION BY group_kind, group_value) AS group_links,
    revenue
FROM {{report_rows}}
