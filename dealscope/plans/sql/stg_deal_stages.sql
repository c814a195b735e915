-- Staging view of the stage lookup.
SELECT stage_id, stage_name FROM stages
