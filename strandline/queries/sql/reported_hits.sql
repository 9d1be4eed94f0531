-- The primaries and the few near-best secondaries.
SELECT hit_id, query_id, rank, parent, tp, s1 FROM $judged_hits(sound_hits) WHERE stays
