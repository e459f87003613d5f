SELECT count(*) AS ratings FROM ratings
