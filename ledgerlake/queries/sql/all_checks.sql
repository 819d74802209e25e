-- uses: validation_report, validate_models
FROM validation_report UNION ALL FROM validate_models
