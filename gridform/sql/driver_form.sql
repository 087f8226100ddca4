WITH -- @entries
-- @features
SELECT event_id, driver_number, racecraft_score, is_dnf, avg_finish_l5, recent_dnf_count_l5, avg_racecraft_l22, qualifying_gap_to_pole FROM features
