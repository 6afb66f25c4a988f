WITH held AS (SELECT *, [$compared] AS held_values FROM $stored WHERE is_current),
differing AS (
    SELECT held.* EXCLUDE (held_values)
    FROM held JOIN (SELECT $key, [$compared] AS offered_values FROM $offered) USING ($key)
    WHERE list_bool_or(list_transform(held_values, lambda value, position: value <> offered_values[position]))
)
SELECT *, 'new' AS change_type FROM $offered ANTI JOIN held USING ($key)
UNION ALL
SELECT *, 'reopened' FROM $offered SEMI JOIN differing USING ($key)
UNION ALL
SELECT * REPLACE ($time AS valid_to, false AS is_current), 'closed' FROM differing
