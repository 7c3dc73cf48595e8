WITH RECURSIVE baskets AS (
    SELECT list(DISTINCT tech || ':' || rule) AS items
    FROM failures SEMI JOIN accepting USING (run_day, site_id, tech)
    GROUP BY run_day, site
),
singles AS (
    SELECT item, count(*) / (SELECT count(*) FROM baskets) AS share
    FROM (SELECT unnest(items) AS item FROM baskets)
    GROUP BY item
),
item_sets(members, by_chance) AS (
    SELECT [item], share FROM singles
    UNION ALL
    SELECT list_append(members, item), by_chance * share FROM item_sets, singles
        WHERE item > members[-1]
)
SELECT array_to_string(members, ',') AS pattern, len(members)::INTEGER AS item_count, site_days,
    site_days / total AS support, site_days / total / by_chance AS lift
FROM (SELECT members, by_chance, count(*) AS site_days
      FROM item_sets JOIN baskets ON list_has_all(items, members) GROUP BY ALL),
    (SELECT count(*) AS total FROM baskets)
WHERE 20 * site_days >= total
