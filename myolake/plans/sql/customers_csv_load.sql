SELECT * FROM crm_customers
