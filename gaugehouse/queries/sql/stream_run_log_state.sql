-- uses: run_log_state
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds FROM run_log_state
