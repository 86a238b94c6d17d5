-- Data lines of the CSV snapshot: numbers bare, other values quoted with inner quotes doubled,
-- any null as two double quotes.
SELECT concat_ws(',',
  coalesce(CAST(id AS VARCHAR), '""'),
  '"' || coalesce(replace(name, '"', '""'), '') || '"',
  '"' || coalesce(replace(sex, '"', '""'), '') || '"',
  '"' || coalesce(replace(age, '"', '""'), '') || '"',
  '"' || coalesce(replace(height, '"', '""'), '') || '"',
  '"' || coalesce(replace(weight, '"', '""'), '') || '"',
  '"' || coalesce(replace(team, '"', '""'), '') || '"',
  '"' || coalesce(replace(noc, '"', '""'), '') || '"',
  '"' || coalesce(replace(games, '"', '""'), '') || '"',
  coalesce(CAST(year AS VARCHAR), '""'),
  '"' || coalesce(replace(season, '"', '""'), '') || '"',
  '"' || coalesce(replace(city, '"', '""'), '') || '"',
  '"' || coalesce(replace(sport, '"', '""'), '') || '"',
  '"' || coalesce(replace(event, '"', '""'), '') || '"',
  '"' || coalesce(replace(medal, '"', '""'), '') || '"') AS line
FROM athlete_events
