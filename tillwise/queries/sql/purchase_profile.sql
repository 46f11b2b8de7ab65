WITH kept_visits AS {complete_purchases}
SELECT * FROM {profile_of_kept_visits}
