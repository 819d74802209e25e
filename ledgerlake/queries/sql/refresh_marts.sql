-- uses: validate_models
SELECT coalesce(dataset, 'overall') AS dataset, count(*) AS total_checks, count(*) FILTER (success) AS passed_checks,
       if(total_checks = passed_checks, 'PASSED', 'FAILED') AS status
FROM validate_models
GROUP BY ROLLUP (validate_models.dataset)
