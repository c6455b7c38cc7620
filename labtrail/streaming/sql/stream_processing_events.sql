SELECT * FROM processing_events
