-- Session gaps per length bucket and time of day.
SELECT session_length, tod_name, count(*) AS sessions
FROM @include(game_session_lengths)
GROUP BY session_length, tod_name
