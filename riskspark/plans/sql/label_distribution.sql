-- Count and share of each label of the delivered applications, named by value.
SELECT CAST(TARGET AS TINYINT) AS TARGET,
       CASE WHEN TARGET = 0 THEN 'No Default' WHEN TARGET = 1 THEN 'Default' END AS label,
       CAST(count(*) AS BIGINT) AS count,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM application_train GROUP BY TARGET
