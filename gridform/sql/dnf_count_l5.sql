WITH -- @entries
-- @features
SELECT event_id, driver_number, recent_dnf_count_l5 FROM features
