select customer_id, first_name, last_name, email, street, city, state, country,
       timestamp '2024-06-01 00:00:00' as start_time, timestamp '9999-12-31 00:00:00' as end_time, true as is_current
from customer_raw
where customer_id is not null
qualify row_number() over (partition by customer_id order by regexp_extract(file_path, 'customer_([0-9]{14})', 1) desc, file_path desc, file_row desc) = 1
