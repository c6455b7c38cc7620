SELECT requisitionid, recipient, happened_at, username AS dispatcher
FROM recipient_assignments ANTI JOIN first_assignment USING (requisitionid, happened_at)
WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL
