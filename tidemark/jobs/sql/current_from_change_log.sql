with log as (
    select * from (select * exclude (logged_at) from customer_changes union all select * exclude (logged_at) from late_changes)
    where customer_id is not null and commit_ts <= timestamp '2024-06-01 00:00:00'
), top as (select customer_id, max(commit_seq) as commit_seq from log group by customer_id)
select customer_id, first_name, last_name, email, street, city, state, country, update_timestamp
from customer_current
where customer_id is null or customer_id not in (select customer_id from top)
union all
select distinct customer_id, first_name, last_name, email, street, city, state, country, update_timestamp
from log join top using (customer_id, commit_seq)
where change_action = 'INSERT'
