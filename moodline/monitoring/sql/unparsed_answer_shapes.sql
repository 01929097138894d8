-- Answers that are no number, with digits and words masked.
SELECT model_name,
       regexp_replace(regexp_replace(answer, '\p{Nd}+', '9', 'g'), '\p{L}+( \p{L}+)*', 'a', 'g') AS shape,
       count(*) AS call_count, min(answer) AS example, count(*) / any_value(answers) AS share
FROM (SELECT *, count(answer) OVER (PARTITION BY model_name) AS answers FROM logged_calls)
WHERE answer IS NOT NULL AND score IS NULL
GROUP BY model_name, shape
