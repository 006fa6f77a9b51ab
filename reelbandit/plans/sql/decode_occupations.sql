SELECT user_id,
  CASE WHEN occupation BETWEEN 0 AND 20 THEN
    ['other', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student', 'customer service',
     'doctor/health care', 'executive/managerial', 'farmer', 'homemaker', 'K-12 student', 'lawyer', 'programmer',
     'retired', 'sales/marketing', 'scientist', 'self-employed', 'technician/engineer', 'tradesman/craftsman',
     'unemployed', 'writer'][occupation + 1]
  ELSE CAST(occupation AS VARCHAR) END AS occupation_text
FROM viewers
