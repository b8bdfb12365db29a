-- Each deployment, once for every device that its id names.
${device_tokens(build_deployments)}
