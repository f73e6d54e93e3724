-- uses: newest_lines
SELECT feed, city, file_id, exported_at, texts::DOUBLE[] AS measures FROM newest_lines
