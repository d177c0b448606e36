-- prod_users given the columns, order and types of the model users spec.
SELECT source_id, source_object, email, full_name, plan, company, signup_date, CAST(age AS INTEGER) AS age, tags, referral_code
FROM prod_users
