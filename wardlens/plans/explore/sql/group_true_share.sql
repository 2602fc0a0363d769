-- uses: hospital_master
SELECT hospital_type, avg(is_penalized::INT) AS penalized_share FROM hospital_master GROUP BY ALL
