{{normalize_claims}}
