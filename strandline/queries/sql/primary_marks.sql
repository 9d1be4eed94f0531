-- Which stored hits are primary.
SELECT hit_id, query_id, rank, parent, tp FROM $judged_hits(sound_hits)
