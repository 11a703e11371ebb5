SELECT id, coalesce(name, '') AS name, coalesce(email, '') AS email, age, coalesce(gender, '') AS gender,
       coalesce(country, '') AS country, coalesce(address, '') AS address, coalesce(phone, '') AS phone
FROM crm_customers
