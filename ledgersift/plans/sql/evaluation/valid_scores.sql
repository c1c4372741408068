-- Each run's scores from 0 to 1, without repeats.
SELECT DISTINCT screener, scored_on, cuenta, score FROM screening_scores WHERE score BETWEEN 0 AND 1
