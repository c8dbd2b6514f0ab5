-- Every line that can be split, repeats included.
-- uses: split_lines
SELECT * FROM split_lines WHERE verdict NOT IN ('blank', 'bad_quoting')
