SELECT c AS ratings_per_user, count(*) AS n_users FROM (SELECT user_id, count(*) AS c FROM ratings GROUP BY user_id) GROUP BY c
