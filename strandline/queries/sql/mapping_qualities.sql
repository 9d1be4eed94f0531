-- The confidence of each stored hit.
SELECT hit_id, query_id, tp, s1, s2, mapq FROM $judged_hits(sound_hits)
