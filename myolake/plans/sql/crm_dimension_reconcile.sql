WITH {decoded_changes},
both_copies AS (
    SELECT coalesce(c.id, d.id) AS id, c.id IS NOT NULL AS in_crm, d.is_deleted,
           list_filter([
               CASE WHEN coalesce(c.name, '') <> d.name THEN 'name' END,
               CASE WHEN coalesce(c.email, '') <> d.email THEN 'email' END,
               CASE WHEN coalesce(c.age, 0) <> d.age THEN 'age' END,
               CASE WHEN coalesce(c.gender, '') <> d.gender THEN 'gender' END,
               CASE WHEN coalesce(c.country, '') <> d.country THEN 'country' END,
               CASE WHEN coalesce(c.address, '') <> d.address THEN 'address' END,
               CASE WHEN coalesce(c.phone, '') <> d.phone THEN 'phone' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM crm_customers c FULL JOIN latest_dim d ON c.id = d.id
),
judged AS (
    SELECT id, differing,
           CASE WHEN is_deleted IS NULL THEN 'not_captured'
                WHEN NOT in_crm THEN CASE WHEN is_deleted = 0 THEN 'not_in_crm' END
                WHEN is_deleted = 1 THEN 'deleted'
                WHEN len(differing) > 0 THEN 'different'
           END AS status
    FROM both_copies
)
SELECT id, status, CASE WHEN status = 'different' THEN differing ELSE [] END AS differing_columns
FROM judged
WHERE status IS NOT NULL
