SELECT * FROM (${ml_ready_dataset})
