WITH kept_visits AS {complete_visits}
SELECT * EXCLUDE (tamanio_ciudad) FROM {profile_of_kept_visits}
