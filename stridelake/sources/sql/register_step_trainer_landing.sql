SELECT * FROM step_trainer_records
