-- uses: headlines
SELECT * FROM headlines
