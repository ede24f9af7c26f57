SELECT * FROM clean WHERE instant BETWEEN arrival - INTERVAL 2 HOUR AND arrival + INTERVAL 2 HOUR
