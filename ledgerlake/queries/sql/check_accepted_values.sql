-- uses: all_checks
SELECT * FROM all_checks WHERE check_name = 'accepted_values'
