WITH appearances AS (
    SELECT game_id, player_id,
           count(*) FILTER (result = 1 AND score_differential_after_shot > score_differential_before_shot)
               AS home_baskets,
           count(*) FILTER (result = 1 AND score_differential_after_shot < score_differential_before_shot)
               AS away_baskets
    FROM shots
    WHERE game_id IS NOT NULL AND player_id IS NOT NULL
    GROUP BY game_id, player_id
), own AS (
    SELECT game_id, player_id, home_baskets > away_baskets AS at_home
    FROM appearances WHERE home_baskets != away_baskets
), votes AS (
    SELECT asked.game_id, asked.player_id, sum(if(here.at_home = (me.at_home = there.at_home), 1, -1)) AS for_home
    FROM appearances asked
    JOIN own here ON here.game_id = asked.game_id
    JOIN own me ON me.player_id = asked.player_id
    JOIN own there ON there.game_id = me.game_id AND there.player_id = here.player_id
    WHERE asked.home_baskets = asked.away_baskets
    GROUP BY ALL
)
SELECT game_id, player_id, home_baskets, away_baskets,
       CASE WHEN home_baskets > away_baskets OR for_home > 0 THEN 'home'
            WHEN home_baskets < away_baskets OR for_home < 0 THEN 'away' END AS side,
       CASE WHEN home_baskets != away_baskets THEN 'own' WHEN for_home != 0 THEN 'others' ELSE 'unknown' END AS basis
FROM appearances LEFT JOIN votes USING (game_id, player_id)
