SELECT * FROM consenting ANTI JOIN trusted_phone ON lower(email) = lower(user_email)
