-- Distinct whole lines of the stop list.
SELECT DISTINCT line AS word FROM stopword_lines
