-- One profile per subscriber: the first loaded row, ages outside 1..100 set to null.
SELECT msno, city, CASE WHEN bd BETWEEN 1 AND 100 THEN bd END AS bd, gender, registered_via
FROM member_profiles
WHERE msno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msno ORDER BY load_seq) = 1
