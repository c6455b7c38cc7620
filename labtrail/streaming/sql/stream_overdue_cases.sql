SELECT requisitionid, accessioned_at, accessioned_at + INTERVAL 240 HOUR AS due_at, assigned_at
FROM case_turnaround
WHERE due_at <= (SELECT timezone('UTC', max(loaded_at)) FROM lab_events)
  AND (assigned_at IS NULL OR assigned_at > due_at)
