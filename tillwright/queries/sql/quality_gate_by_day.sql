SELECT arrival_date, count(*) AS checked, count(error_code) AS rejected, rejected / checked AS reject_rate,
    rejected * 10 <= checked AS passed, if(passed, checked - rejected, 0) AS published
FROM first_copies_of_shop
GROUP BY arrival_date
