with edited as (
    select *, true as was_there from (select customer_id, first_name, last_name, email, street, city, state, country, update_timestamp from customer_current)
    union all
    select customer_id, first_name, last_name, email, street, city, state, country, timestamp '2024-06-01 00:00:00', false
    from customer_changes where change_action = 'INSERT' and not is_update
), marked as (
    select *, state is null as updated, coalesce(email not like '%@%', false) as deleted from edited
)
select customer_id, first_name, last_name, email, street, city, state, country, update_timestamp, 'DELETE' as change_action, not deleted as is_update
from marked where was_there and (updated or deleted)
union all
select customer_id, first_name, last_name, email, street, city, coalesce(state, 'UNKNOWN'), country,
       case when updated then timestamp '2024-06-01 00:00:00' else update_timestamp end, 'INSERT', was_there
from marked where not deleted and (updated or not was_there)
