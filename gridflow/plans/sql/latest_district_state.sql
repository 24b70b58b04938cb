SELECT *, max(cycle_id) OVER () - cycle_id AS cycles_behind FROM latest_states
