from linkrec.cli import main

main()
