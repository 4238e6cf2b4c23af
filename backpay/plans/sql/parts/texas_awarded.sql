(fk_vcmplnt_stscd IN (950, 970, 999) OR contains(awarded, 'YES'))
AND fk_vcmplnt_stscd IS DISTINCT FROM 975
