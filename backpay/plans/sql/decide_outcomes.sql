SELECT row_id, state_name, case_decided_in_favor_of_claimant,
    case_decided_in_favor_of_claimant_reason
FROM ({{enrich_violations}})
