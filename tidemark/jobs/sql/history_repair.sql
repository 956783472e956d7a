with newest as (
    select customer_id, first_name, last_name, email, street, city, state, country, update_timestamp as start_time
    from customer_current
    where customer_id is not null and update_timestamp is not null
    qualify row_number() over (partition by customer_id order by update_timestamp desc, first_name desc nulls last, last_name desc nulls last, email desc nulls last, street desc nulls last, city desc nulls last, state desc nulls last, country desc nulls last) = 1
), versions as (
    select customer_id, first_name, last_name, email, street, city, state, country, start_time,
           case when end_time > start_time then end_time else timestamp '9999-12-31 00:00:00' end as end_time
    from customer_history
    where customer_id is not null and start_time is not null
), earlier as (
    select v.* from versions v left join newest n using (customer_id)
    where n.customer_id is null or v.start_time < n.start_time
    qualify row_number() over (partition by v.customer_id, v.start_time order by v.end_time desc, v.first_name desc nulls last, v.last_name desc nulls last, v.email desc nulls last, v.street desc nulls last, v.city desc nulls last, v.state desc nulls last, v.country desc nulls last) = 1
), chain as (
    select *, false as live from earlier
    union all
    select customer_id, first_name, last_name, email, street, city, state, country, start_time, timestamp '9999-12-31 00:00:00', true from newest
), followed as (
    select *, lead(start_time) over (partition by customer_id order by start_time) as next_start from chain
), ended as (
    select * replace (case when next_start is null and not live and end_time = timestamp '9999-12-31 00:00:00'
                           then timestamp '2024-06-01 00:00:00' else least(end_time, next_start) end as end_time)
    from followed
)
select customer_id, first_name, last_name, email, street, city, state, country, start_time, end_time, end_time = timestamp '9999-12-31 00:00:00' as is_current
from ended
