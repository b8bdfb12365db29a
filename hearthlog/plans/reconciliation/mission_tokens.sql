-- Each of the study's recordings, once for every device that its id names.
${device_tokens(study_missions)}
