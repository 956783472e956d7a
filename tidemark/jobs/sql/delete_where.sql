-- Rows whose email has an '@' or is NULL.
SELECT * FROM customer_current WHERE email IS NULL OR contains(email, '@')
