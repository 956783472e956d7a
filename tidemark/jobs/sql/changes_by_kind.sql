-- Every change-log row with its kind.
SELECT commit_seq, customer_id, change_action, is_update,
  CASE WHEN change_action = 'INSERT' AND NOT is_update THEN 'insert'
       WHEN change_action = 'INSERT' THEN 'update_new'
       WHEN is_update THEN 'update_old' ELSE 'delete' END AS kind
FROM customer_changes
